"""Run a corpus job from the command line."""

from rigbooks.cli import main
from rigbooks.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(modules=[jobs]))
