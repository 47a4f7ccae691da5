from taxloom.cli import main

raise SystemExit(main())
