"""Run a corpus job from the command line: `python -m caseweave.llm JOB --data-dir DIR [options]`."""

from caseweave.__main__ import main
from caseweave.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
