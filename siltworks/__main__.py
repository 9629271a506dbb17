"""Entry point for `python -m siltworks` and spark-submit."""

from siltworks.cli import main

if __name__ == "__main__":
    main()
