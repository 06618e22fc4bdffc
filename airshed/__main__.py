"""Entry point for `python -m airshed` and for `spark-submit`."""

from airshed.cli import main

if __name__ == "__main__":
    main()
