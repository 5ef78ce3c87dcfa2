"""Entry point: run `python -m advertmill --help`, or pass this file to spark-submit."""

from advertmill.cli import main

if __name__ == "__main__":
    main()
