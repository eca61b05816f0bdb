from fareledger.cli import main

main()
