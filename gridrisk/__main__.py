"""Entry point for ``python -m gridrisk JOB DATA_DIR [options]``."""

from gridrisk.cli import main

if __name__ == "__main__":
    main()
