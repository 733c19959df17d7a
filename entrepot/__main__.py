from entrepot.cli import main

raise SystemExit(main())
