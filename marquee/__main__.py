"""``python -m marquee``: run a query or a job."""

from marquee.cli import main

raise SystemExit(main())
