from brookmill.llm.cli import main

main()
