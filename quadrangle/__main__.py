from quadrangle.cli import main

main()
