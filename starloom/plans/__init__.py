"""The warehouse model: mapping, table pipelines, layout, refresh and jobs."""
