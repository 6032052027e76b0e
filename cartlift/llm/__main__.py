"""``python -m cartlift.llm JOB ...`` runs a job from ``cartlift.llm.jobs``."""

from cartlift.cli import get_module_jobs, main
from cartlift.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
