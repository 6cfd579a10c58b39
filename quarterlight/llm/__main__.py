"""Entry point for running a corpus job from the command line or with ``spark-submit``."""

from quarterlight.cli import jobs_in, main
from quarterlight.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in([jobs]))
