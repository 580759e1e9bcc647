"""The bronze, silver and gold layers and the full-refresh jobs that load them."""
