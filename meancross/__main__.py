"""`python -m meancross`: run a job from the command line."""

from meancross.cli import main

main()
