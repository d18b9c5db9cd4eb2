"""Entry point for ``python -m mailtally.llm`` and ``spark-submit``."""

from mailtally.llm.cli import main

if __name__ == "__main__":
    main()
