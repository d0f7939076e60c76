from stockwright.cli import main

raise SystemExit(main())
