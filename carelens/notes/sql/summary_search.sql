('Patient history including housing status, social determinants of health, '
 || 'psychiatric conditions, substance use, emergency visits, and discharge planning')
