"""Command-line entry point for corpus jobs."""

from splitline.cli import discover_jobs, main
from splitline.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs), program="splitline.llm")
