from nextshelf.cli import main
from nextshelf.llm.jobs import JOBS

main(offered=JOBS)
