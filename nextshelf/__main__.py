from nextshelf.cli import main

main()
