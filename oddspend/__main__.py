from oddspend.cli import main

main()
