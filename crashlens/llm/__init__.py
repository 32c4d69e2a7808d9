"""Jobs that prepare text for language-model training: near-duplicate and
repeated-passage detection, decontamination, quality and license screening,
personal data replacement, tokenised output, web archives and packing."""
