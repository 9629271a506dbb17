"""Jobs for one-dimensional consolidation: soil columns and oedometers."""
