"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package.
"""

from cellmill.llm.chat import fold_events, format_event_log, render_conversations
from cellmill.llm.decontamination import drop_contaminated, find_contamination
from cellmill.llm.language_id import fit_languages, identify_languages, keep_identified
from cellmill.llm.licenses import scan_licenses
from cellmill.llm.line_dedup import remove_repeated_lines
from cellmill.llm.mixing import Mix, mix_documents, plan_mix
from cellmill.llm.quality import assess_quality, keep_good
from cellmill.llm.sharding import Shard, assign_shards, even_tree, write_shards
from cellmill.llm.simhash import drop_near_copies, simhash_components
from cellmill.llm.substring_dedup import remove_repeated_strings

__all__ = [
    "Mix",
    "Shard",
    "assess_quality",
    "assign_shards",
    "drop_contaminated",
    "drop_near_copies",
    "even_tree",
    "find_contamination",
    "fit_languages",
    "fold_events",
    "format_event_log",
    "identify_languages",
    "keep_good",
    "keep_identified",
    "mix_documents",
    "plan_mix",
    "remove_repeated_lines",
    "remove_repeated_strings",
    "render_conversations",
    "scan_licenses",
    "simhash_components",
    "write_shards",
]
