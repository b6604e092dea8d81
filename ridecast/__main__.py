"""Entry point for ``python -m ridecast``."""

from ridecast.cli import main

if __name__ == "__main__":
    main()
