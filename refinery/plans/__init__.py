"""The retail pipeline: rule tables, layer transforms, reports and jobs."""
