from loanloom.cli import main

main()
