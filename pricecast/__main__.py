from pricecast.cli import main

main()
