"""Run a job from the command line."""

from loadwarden.cli import main

if __name__ == "__main__":
    main()
