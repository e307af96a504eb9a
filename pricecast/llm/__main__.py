from pricecast.cli import main
from pricecast.llm import jobs

main(modules=[jobs])
