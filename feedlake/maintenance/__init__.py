"""Jobs for bootstrapping, maintaining and auditing the stores."""
