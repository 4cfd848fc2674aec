"""Entry point for running the corpus jobs with ``python -m roadbeat.llm``."""

from roadbeat.llm.cli import main

main()
