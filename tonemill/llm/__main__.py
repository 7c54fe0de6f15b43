"""``python -m tonemill.llm JOB`` runs a corpus job."""

from tonemill.cli import main
from tonemill.llm.jobs import JOBS

main(jobs=JOBS)
