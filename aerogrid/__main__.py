from aerogrid.cli import main

raise SystemExit(main())
