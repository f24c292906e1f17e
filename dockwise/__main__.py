from dockwise.cli import main

main()
