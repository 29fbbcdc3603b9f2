"""Reference implementations of the reports in plain DuckDB SQL, not optimized for scale.

The statements live in a `sql` directory next to the code they describe. They document the results and
serve as an independent test oracle.
"""

from pathlib import Path


def statements() -> dict[str, str]:
    """Load all available reference SQL statements, keyed by report name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
