"""Balances of the extracted ledger, across all files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, expr, lit

from pricewatch.functions.amounts import MONEY, MONEY_TOTAL, sum_money
from pricewatch.functions.dates import month_start, run_date
from pricewatch.operators.ledger import LINE_KEYS
from pricewatch.operators.ordering import add_running_total
from pricewatch.operators.subtotals import with_subtotals
from pricewatch.plans.ledger.extraction import read_entries
from pricewatch.settings import COMPANY_BANNER, RUN_DATE
from pricewatch.sources.tables import Tables
from pricewatch.storage.scratch import materialize

_ENTRY_ORDER = ["entry_date", *LINE_KEYS]


def ledger_trial_balance(
    spark: SparkSession, data_dir: str, company_banner: str = COMPANY_BANNER
) -> DataFrame:
    """Sum debits and credits by month, establishment, business unit and account, with subtotals.

    Suspect entries are included and counted. Entries with an invalid date are grouped under a null
    month.
    """
    grains = {
        "month": "month_start",
        "establishment": "establishment",
        "unit": "business_unit",
        "account": "account",
    }
    entries = read_entries(Tables(spark, data_dir), company_banner)
    totals = with_subtotals(
        entries.withColumn("month_start", month_start("entry_date")),
        grains,
        entry_count=count("*"),
        suspect_count=count_if("suspect"),
        debit_total=sum_money("debit"),
        credit_total=sum_money("credit"),
    )
    return totals.withColumn(
        "net", expr("debit_total - credit_total").cast(MONEY_TOTAL)
    )


def ledger_running_balance(
    spark: SparkSession, data_dir: str, company_banner: str = COMPANY_BANNER
) -> DataFrame:
    """Compute the running balance per establishment and account, starting from 0.

    Suspect and undated entries are excluded. Entries are ordered by entry date, so a backdated
    entry is applied on the day it is dated.
    """
    account_keys = ["establishment", "account"]
    amount = expr("debit - credit").cast(MONEY).alias("amount")
    entries = materialize(
        read_entries(Tables(spark, data_dir), company_banner)
        .filter("NOT suspect AND entry_date IS NOT NULL")
        .select(*LINE_KEYS, *account_keys, "entry_date", amount)
    )
    with_balance = add_running_total(
        entries, account_keys, _ENTRY_ORDER, col("amount"), "balance"
    )
    return with_balance.withColumn("balance", col("balance").cast(MONEY_TOTAL))


def ledger_open_items(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = RUN_DATE,
    company_banner: str = COMPANY_BANNER,
) -> DataFrame:
    """Clear debits against equal credits in FIFO order and return the open items with their age.

    Within an establishment, business unit, account and amount, the nth debit clears the nth credit.
    An entry is therefore open if its rank on its own side exceeds the opposite side's entry count.
    """
    as_of = run_date(as_of)
    match_keys = ["establishment", "business_unit", "account", "amount"]
    entries = materialize(
        read_entries(Tables(spark, data_dir), company_banner)
        .filter("NOT suspect AND debit != credit")
        .filter(col("entry_date") <= as_of)
        .withColumn("amount", expr("abs(debit - credit)").cast(MONEY))
        .withColumn("side", expr("IF(debit > credit, 'debit', 'credit')"))
        .select(*match_keys, "side", *_ENTRY_ORDER)
    )
    # A null-dated offset row sorts first on each side and subtracts the opposite side's count.
    opposite_side = expr("IF(side = 'debit', 'credit', 'debit')").alias("side")
    offsets = entries.groupBy(*match_keys, opposite_side).agg(
        (-count("*")).alias("step")
    )
    with_offsets = entries.withColumn("step", lit(1)).unionByName(
        offsets, allowMissingColumns=True
    )
    running_counts = add_running_total(
        with_offsets, [*match_keys, "side"], _ENTRY_ORDER, col("step"), "uncleared"
    )
    return running_counts.filter("uncleared > 0").select(
        *LINE_KEYS,
        "establishment",
        "business_unit",
        "account",
        "side",
        "amount",
        "entry_date",
        datediff(lit(as_of), "entry_date").alias("age_days"),
    )
