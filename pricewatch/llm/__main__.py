"""``python -m pricewatch.llm``: run one corpus job."""

from pricewatch.catalog import get_module_jobs
from pricewatch.cli import main
from pricewatch.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
