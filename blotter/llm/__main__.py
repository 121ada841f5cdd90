"""Run a corpus job on a directory of tables: ``python -m blotter.llm JOB TABLES OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from blotter.llm.decontamination import run_decontamination
from blotter.llm.exact_dedup import run_exact_dedup
from blotter.llm.html_extraction import run_html_extraction
from blotter.llm.language_id import run_language_id
from blotter.llm.license_scan import run_license_scan
from blotter.llm.piece_encoding import run_piece_encoding
from blotter.llm.pii import run_personal_data
from blotter.llm.quality import run_quality_classifier
from blotter.llm.simhash_dedup import run_simhash_dedup
from blotter.llm.substring_dedup import run_substring_dedup
from blotter.session import build_session
from blotter.sources.parquet import create_table

JOBS = {
    "html_extraction": run_html_extraction,
    "language_id": run_language_id,
    "quality_classifier": run_quality_classifier,
    "license_scan": run_license_scan,
    "personal_data": run_personal_data,
    "exact_dedup": run_exact_dedup,
    "simhash_dedup": run_simhash_dedup,
    "substring_dedup": run_substring_dedup,
    "decontamination": run_decontamination,
    "piece_encoding": run_piece_encoding,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to a new Parquet directory."""
    parser = argparse.ArgumentParser(
        prog="blotter.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of: %(choices)s")
    parser.add_argument(
        "tables", help="folder that holds each input table as NAME.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    create_table(
        JOBS[args.job](build_session(f"blotter {args.job}"), args.tables), args.output
    )


if __name__ == "__main__":
    main()
