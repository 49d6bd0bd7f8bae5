"""Individual scorecard transformations, each applied in isolation to a full export.

Use these to debug a published metric by inspecting one step's output without running the rest of the pipeline.
"""
