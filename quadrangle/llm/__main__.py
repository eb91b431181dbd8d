"""Run a corpus job from the command line: ``python -m quadrangle.llm <job> <folder> [options]``."""

from quadrangle.cli import main
from quadrangle.llm.queries import JOBS

main(jobs=JOBS)
