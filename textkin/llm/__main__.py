from textkin.cli import main
from textkin.llm import jobs

main(modules=[jobs])
