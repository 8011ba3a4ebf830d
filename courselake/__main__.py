from courselake.cli import main

raise SystemExit(main())
