from bayledger.llm.cli import main

main()
