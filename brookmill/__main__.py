from brookmill.cli import main

main()
