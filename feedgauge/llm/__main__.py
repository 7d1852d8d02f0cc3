"""The corpus reports as commands: `python -m feedgauge.llm <report> <data_dir> [--save FOLDER]`."""

from feedgauge.cli import main
from feedgauge.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
