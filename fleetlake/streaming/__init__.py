"""The refresh jobs as Structured Streaming queries over landing folders."""
