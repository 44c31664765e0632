"""End-to-end pipelines: cleaning run, warehouse build, CSV refresh and dashboard refresh."""
