from pricebook.cli import main

main()
