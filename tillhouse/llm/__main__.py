"""The command line with the corpus jobs: `python -m tillhouse.llm run near_duplicates /data/corpus`."""

import sys

from tillhouse.cli import main
from tillhouse.jobs import get_module_jobs
from tillhouse.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(queries)))
