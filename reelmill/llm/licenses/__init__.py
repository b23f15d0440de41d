"""Detect license notices using a positional index of their rarest words."""

from reelmill.llm.licenses.scan import scan_licenses
from reelmill.llm.licenses.templates import NOTICES, SHORT_PHRASES, Template

__all__ = ["NOTICES", "SHORT_PHRASES", "Template", "scan_licenses"]
