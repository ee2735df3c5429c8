"""enrollkit: enrollment and usage reporting on Apache Spark."""

# Part of every output folder, so stored outputs and stream checkpoints written
# by a different layout are never mixed with this one.
__version__ = "0.2.0"
