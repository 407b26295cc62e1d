from swapmeet.llm.cli import main

main()
