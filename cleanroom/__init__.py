"""cleanroom: Spark jobs for auditing and cleaning labelled datasets.

The library finds train/test leakage (identical bytes, near-identical perceptual
hashes, similar feature vectors), judges duplicate clusters for split
contamination and label conflicts, keeps review manifests of flagged samples,
turns review decisions into removal lists, relabel maps and cleaned datasets,
and injects reproducible label noise.  Every operator takes and returns Spark
DataFrames so that the same plan runs on a laptop and on a cluster.
"""

from cleanroom.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
