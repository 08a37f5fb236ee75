from tunelink.cli import main

main()
