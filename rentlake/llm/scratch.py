"""Intermediate tables of the corpus operators; see ``rentlake.sinks.scratch``."""

from rentlake.sinks.scratch import ShortLivedTables, scratch_folder, written

__all__ = ["ShortLivedTables", "scratch_folder", "written"]
