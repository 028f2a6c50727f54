"""The corpus jobs on the command line: `python -m callgauge.llm JOB DATA`."""

from callgauge.cli import main
from callgauge.llm import (
    alignment,
    byte_pairs,
    collocations,
    decontamination,
    fingerprints,
    language,
    near_duplicates,
    near_vectors,
    personal_data,
    repeats,
    style_tree,
    toxicity,
    warc,
)

MODULES = (
    warc,
    style_tree,
    language,
    toxicity,
    near_duplicates,
    near_vectors,
    repeats,
    fingerprints,
    decontamination,
    personal_data,
    collocations,
    byte_pairs,
    alignment,
)

if __name__ == "__main__":
    main(modules=MODULES)
