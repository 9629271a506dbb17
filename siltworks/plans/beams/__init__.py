"""Jobs for the wet-soil cantilever beam simulations."""
