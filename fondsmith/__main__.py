from fondsmith.cli import main

main()
