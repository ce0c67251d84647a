"""Job status reporting, so that a scheduler can detect partially completed runs."""

import warnings

from ledgerlens.errors import HeldBackWarning
from ledgerlens.functions.frames import create_literal_df
from ledgerlens.sources.zone import Update


def record_outcome(update: Update, step: str, skip_reason: str | None = None) -> None:
    """Write the step's status to ``<step>_outcome``, and warn with the reason if it was skipped."""
    outcome = [(skip_reason is None, skip_reason)]
    schema = "done boolean, reason string"
    update.replace(
        f"{step}_outcome", create_literal_df(update.zone.spark, outcome, schema)
    )
    if skip_reason:
        warnings.warn(
            f"{step} was held back: {skip_reason}", HeldBackWarning, stacklevel=2
        )
