from fleetgauge.cli import main

main()
