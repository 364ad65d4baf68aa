from brandwise.cli import main

main()
