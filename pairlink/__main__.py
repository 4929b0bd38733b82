from pairlink.cli import main

main()
