from railtally.cli import main

main()
