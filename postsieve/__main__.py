from postsieve.cli import main

raise SystemExit(main())
