from swapmeet.cli import main

main()
