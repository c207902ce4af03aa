from tallywalk.cli import main

main()
