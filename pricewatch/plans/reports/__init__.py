"""The streak report, daily summary and client reports, and the daily job that produces them."""
